"""Entry point for `python -m stockwarden.llm` and for spark-submit, with one subcommand per corpus query."""

from collections.abc import Sequence

from stockwarden import cli
from stockwarden.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and print the first rows of its result."""
    cli.main(
        argv,
        cli.build_parser(
            cli.discover_commands([queries]),
            "stockwarden.llm",
            "Prepare a text corpus for training.",
        ),
    )


if __name__ == "__main__":
    main()
