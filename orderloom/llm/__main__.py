"""CLI entry point for the corpus jobs: `python -m orderloom.llm --help`."""

from orderloom.cli import main
from orderloom.llm import queries

CORPUS_JOBS = [
    queries.nearest_vectors,
    queries.repeated_passages,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.stored_tokens,
    queries.benchmark_leaks,
    queries.license_findings,
    queries.packed_pieces,
    queries.document_languages,
    queries.near_copies,
    queries.infilled_texts,
    queries.manifest_entries,
    queries.audited_documents,
    queries.quality_scores,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in CORPUS_JOBS})
