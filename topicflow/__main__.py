"""CLI entry point for ``python -m topicflow`` and ``spark-submit``."""

from topicflow.cli import main

if __name__ == "__main__":
    main()
