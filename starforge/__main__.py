"""Entry point for `python -m starforge`; see `starforge.cli`."""

from starforge.cli import main

if __name__ == "__main__":
    main()
