"""CLI for the corpus jobs: `python -m socialmart.llm <job> <input_dir> [options]`."""

from socialmart.cli import main
from socialmart.llm.queries import CORPUS_JOBS

if __name__ == "__main__":
    main(subjects={"Training data": CORPUS_JOBS})
