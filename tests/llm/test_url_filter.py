import random
import re
from fnmatch import fnmatchcase

from starforge.llm import queries, url_filter
from tests.llm.samples import read_table_rows, with_conflicting_columns
from tests.support import to_multiset

# All URLs are synthetic.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http:///en/",
        "https://example.com",
        "x://com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://www.example.com/EN/",
        "http://notexample.com/en/",
    ),
    *(
        "http://example.com:80/en/",
        "http://a.net?x=/es/",
        "http://a.net#/es/",
        "http://a.net/es",
    ),
    *(
        "http://É.example.com/en/é",
        "http://a\n.net/fr/\n",
        "http://a.org/?u=http://a.net/es/",
    ),
    *(
        "http://a.org/x.com/",
        "http://exampleXcom/en/",
        "http://a.net/fr/" + "ab/" * 30_000,
    ),
]


def brute_force(rows, rules):
    for page_id, url in rows:
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
        )
        matching_rules = [
            (
                len(host_pattern + path_prefix),
                verdict == "block",
                host_pattern + path_prefix,
                verdict,
            )
            for verdict, host_pattern, path_prefix in rules
            if (
                not host_pattern
                or fnmatchcase(host, host_pattern)
                or fnmatchcase(host, f"*.{host_pattern}")
            )
            and fnmatchcase(path, f"{path_prefix}*")
        ]
        yield page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def run_url_filter(spark, rows, rules):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    return to_multiset(
        url_filter.apply_url_rules(
            pages_df, url_filter.build_rule_table(spark, rules)
        ).collect()
    )


def test_edge_case_urls_and_duplicate_rows_match_brute_force(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (None, "http://b.net/es/1"),
        (7, None),
    ]
    assert run_url_filter(spark, rows, queries.URL_RULES) == to_multiset(
        brute_force(rows, queries.URL_RULES)
    )


def test_rule_index_matches_brute_force_with_wildcards_partial_tokens_and_ties(spark):
    rng = random.Random(1)

    def make_name(separator, segments):
        return separator.join(rng.choices(segments, k=rng.randint(1, 3)))

    literals = ["ad", "ads", "bad", "a-b", "c+", "(x"]
    patterns = [*literals, "*", "a*", "*ds"]
    verdicts = rng.choices(["allow", "block"], k=150)
    rules = [
        (verdict, make_name(".", patterns), "/" + make_name("/", patterns))
        for verdict in verdicts
    ]
    rules += [
        ("block", "", "/ad"),
        ("allow", "ad", ""),
        ("block", "ad", ""),
        ("allow", "*", "/b"),
    ]
    rows = [
        (n, f"http://{make_name('.', literals)}/{make_name('/', literals)}")
        for n in range(400)
    ]
    assert run_url_filter(spark, rows, rules) == to_multiset(brute_force(rows, rules))


def test_rule_is_indexed_by_its_least_frequent_complete_token(spark):
    tokens = ["*"] * 9 + ["com"] * 9 + ["example"] * 5 + ["/en"] * 2
    tokens_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    rules = [("block", "example.com", "/en/"), ("block", "Example.com", "/en")]
    rules += [("allow", None, None), (None, "a", "/")]
    index = url_filter.index_rules(url_filter.build_rule_table(spark, rules), tokens_df)
    assert {row.rule: row.token for row in index.collect()} == {
        "example.com/en/": "/en",
        "example.com/en": "example",
        "": "*",
    }


def test_empty_input_or_rules(spark):
    assert not run_url_filter(spark, [], queries.URL_RULES)
    assert run_url_filter(spark, [(1, "http://a/b")], []) == to_multiset(
        [(1, "a", "/b", None, "allow")]
    )


def test_report_on_sample_pages_uses_no_python_udfs(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    rows = read_table_rows(medium_dir, "pages", "page_id", "url")
    assert to_multiset(result.collect()) == to_multiset(
        brute_force(rows, queries.URL_RULES)
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)
