"""Entry point for `python -m wagelens` and `spark-submit`."""

from wagelens.cli import main

if __name__ == "__main__":
    main()
