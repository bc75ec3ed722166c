"""Corpus operator entry point for ``python -m bidlens.llm`` and ``spark-submit``."""

from bidlens.llm.cli import main

if __name__ == "__main__":
    main()
