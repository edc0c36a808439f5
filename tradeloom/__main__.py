"""Entry point for ``python -m tradeloom`` and for ``spark-submit``."""

from tradeloom.cli import main

if __name__ == "__main__":
    main()
