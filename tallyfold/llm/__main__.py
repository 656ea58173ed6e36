"""Run a corpus job from the command line: ``python -m tallyfold.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from tallyfold import cli
from tallyfold.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, then save or print its result."""
    cli.main(argv, cli.discover_jobs([jobs]))


if __name__ == "__main__":
    main()
