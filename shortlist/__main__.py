"""Run a job: ``python -m shortlist <job> ...``, or pass this file to ``spark-submit``."""

from shortlist.cli import main

if __name__ == "__main__":
    main()
