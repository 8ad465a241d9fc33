"""Entry point for ``python -m shelfscope`` and ``spark-submit``."""

from shelfscope.cli import main

if __name__ == "__main__":
    main()
