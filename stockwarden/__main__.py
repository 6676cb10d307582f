"""Entry point for `python -m stockwarden` and for spark-submit."""

from stockwarden.cli import main

if __name__ == "__main__":
    main()
