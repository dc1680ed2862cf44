"""CLI entry point for the corpus operators: `python -m dialmart.llm <query> --data <folder>`."""

from dialmart.cli import main
from dialmart.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
