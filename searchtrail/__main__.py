"""Entry point for `python -m searchtrail` and `spark-submit`."""

from searchtrail.cli import main

if __name__ == "__main__":
    main()
