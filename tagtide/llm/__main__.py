"""Entry point for running the corpus commands via ``python -m tagtide.llm`` or ``spark-submit``."""

from tagtide.llm.cli import main

if __name__ == "__main__":
    main()
