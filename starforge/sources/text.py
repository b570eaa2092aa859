"""Import and export extracts as UTF-8 CSV.

There is no header line, and records end with a line feed. A field is quoted if it contains a comma,
a quote or a line break, with quotes doubled. An empty field is null; an empty string is `""`.
Multiline CSV files aren't splittable, so a large extract should be delivered as many files.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.types import TEXT, nullable_fields, required_fields
from starforge.session import materialized
from starforge.sources.landing import LandingZone
from starforge.sources.schemas import SCHEMAS
from starforge.sources.tables import Table

RECORDS_PER_FILE = 2_000_000

CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

CORRUPT_RECORD_SCHEMA = StructType(required_fields(raw_text=TEXT, file=TEXT))


def export_text(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder as CSV that round-trips through `import_text`."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(folder)


def import_text(folder: str, zone: LandingZone, table_name: str) -> None:
    """Parse a source's CSV extract into its typed table, quarantining corrupt records."""
    parsed_df = (
        zone.spark.read.schema(
            StructType(SCHEMAS[table_name].fields + nullable_fields(raw_text=TEXT))
        )
        .options(**CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord="raw_text")
        # The parser reports an empty field as this sentinel, and Spark converts any field equal to
        # it to null. A sentinel that appears in no file preserves quoted empty strings.
        .option("nullValue", uuid.uuid4().hex)
        # This defaults to the NUL character, which would then be dropped from quoted fields.
        .option("charToEscapeQuoteEscaping", '"')
        .csv(folder)
        .withColumn("file", F.col("_metadata.file_path"))
    )
    is_corrupt = F.col("raw_text").isNotNull()
    with materialized(parsed_df) as df:
        corrupt_records_table(zone, table_name).replace(
            df.filter(is_corrupt).select("raw_text", "file")
        )
        zone.table(table_name).replace(df.filter(~is_corrupt).drop("raw_text", "file"))


def corrupt_records_table(zone: LandingZone, table_name: str) -> Table:
    """Return the table of corrupt records and their file paths from a source's last CSV import."""
    return Table(
        zone.spark, f"{zone.folder}/damaged/{table_name}", CORRUPT_RECORD_SCHEMA
    )
