"""Rebuild the whole warehouse from a folder of received files: ``python -m starmart FOLDER``."""

import argparse
import datetime as dt

from starmart.jobs.landing import rebuild_from_folder
from starmart.plans import marts
from starmart.session import build_session


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("folder", help="folder of CSV files, in any store that Spark reads")
    parser.add_argument("--first", type=dt.date.fromisoformat, default=marts.WINDOW_FIRST, help="first day of the marts")
    parser.add_argument("--last", type=dt.date.fromisoformat, default=marts.WINDOW_LAST, help="last day of the marts")
    parser.add_argument("--weeks", type=int, nargs=2, default=(marts.WEEK_FIRST, marts.WEEK_LAST),
                        help="first and last ISO week of the marketing mart")
    chosen = parser.parse_args(arguments)
    rows = rebuild_from_folder(build_session(), chosen.folder, chosen.first, chosen.last, *chosen.weeks).count()
    print(f"published; the marketing mart has {rows} rows")


if __name__ == "__main__":
    main()
