"""Entry point for spark-submit: ``spark-submit submit.py load ...``."""

from musterbook.cli import main

if __name__ == "__main__":
    main()
