"""Entry point for `python -m dialmart` and spark-submit."""

from dialmart.cli import main

if __name__ == "__main__":
    main()
