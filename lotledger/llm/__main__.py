"""Run a corpus job: ``python -m lotledger.llm --help``."""

from lotledger.cli import main

if __name__ == "__main__":
    main(module_names=["llm.jobs"])
