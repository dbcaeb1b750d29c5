"""Entry point for `python -m socialmart` and for spark-submit."""

from socialmart.cli import main

if __name__ == "__main__":
    main()
