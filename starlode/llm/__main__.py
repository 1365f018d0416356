"""Entry point for ``python -m starlode.llm`` and ``spark-submit``."""

from starlode.llm.cli import main

if __name__ == "__main__":
    main()
