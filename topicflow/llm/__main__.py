"""Run one corpus operator, with its production settings, on the stored tables."""

import argparse

from topicflow.llm import queries
from topicflow.session import build_session

RUNS = (
    queries.document_licenses,
    queries.document_languages,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.duplicate_classes,
    queries.nearest_embeddings,
    queries.archived_pages,
    queries.token_digests,
    queries.packed_documents,
)

if __name__ == "__main__":
    runs = {query.__name__: query for query in RUNS}
    parser = argparse.ArgumentParser(
        prog="python -m topicflow.llm", description=__doc__
    )
    parser.add_argument("name", choices=runs)
    parser.add_argument("--data", required=True, help="the folder of the stored tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    arguments = parser.parse_args()
    runs[arguments.name](build_session(), arguments.data).write.parquet(
        arguments.output
    )
