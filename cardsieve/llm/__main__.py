"""Run a corpus query with `python -m cardsieve.llm`, or submit this file to a cluster."""

from cardsieve.llm.cli import main

if __name__ == "__main__":
    main()
