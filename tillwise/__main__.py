"""CLI entry point for ``python -m tillwise`` and ``spark-submit tillwise/__main__.py``."""

from tillwise.cli import main

if __name__ == "__main__":
    main()
