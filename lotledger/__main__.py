"""Entry point for running jobs with ``python -m lotledger`` or ``spark-submit``."""

from lotledger.cli import main

if __name__ == "__main__":
    main()
