"""Entry point for ``python -m basketrank`` and ``spark-submit``."""

from basketrank.cli import main

if __name__ == "__main__":
    main()
