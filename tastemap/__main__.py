"""CLI entry point for ``python -m tastemap`` and ``spark-submit tastemap/__main__.py``."""

from tastemap.cli import main

if __name__ == "__main__":
    main()
