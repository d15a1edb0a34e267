"""CLI entry point for `python -m siftwell` and `spark-submit siftwell/__main__.py`."""

from siftwell.cli import main

if __name__ == "__main__":
    main()
