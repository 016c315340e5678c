"""Entry point for ``python -m hearthstat`` and ``spark-submit``."""

from hearthstat.cli import main

if __name__ == "__main__":
    main()
