"""Command-line entry point for the corpus jobs: ``python -m plantshift.llm JOB DATA_DIR [options]``."""

import sys

from plantshift.cli import main
from plantshift.llm import queries

sys.exit(
    main(
        modules=[queries],
        description="Prepare a text corpus for language-model training.",
    )
)
