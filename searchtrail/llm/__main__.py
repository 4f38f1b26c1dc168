"""Entry point for `python -m searchtrail.llm` and `spark-submit`."""

from searchtrail.cli import main
from searchtrail.llm import commands

if __name__ == "__main__":
    main(module=commands)
