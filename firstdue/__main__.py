"""Entry point for `python -m firstdue` and for `spark-submit`."""

from firstdue.cli import main

if __name__ == "__main__":
    main()
