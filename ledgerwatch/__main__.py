"""Command line: python -m ledgerwatch {monitor PATH [DD-MM-YYYY] | all PATH | overview PATH}.

Prints the number of alerts (and the first 20 for `all`, every month for
`overview`). Exit status 2 on bad usage or a bad date.
"""

from __future__ import annotations

import sys

from ledgerwatch.plans import commands

USAGE = "usage: python -m ledgerwatch {monitor PATH [DD-MM-YYYY] | all PATH | overview PATH}"


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in ("monitor", "all", "overview"):
        print(USAGE, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("ledgerwatch").getOrCreate()
    mode, path = argv[0], argv[1]
    try:
        if mode == "monitor":
            commands.report_alerts(commands.run_monitor(spark, path, argv[2] if len(argv) > 2 else None), print)
        elif mode == "all":
            commands.report_alerts(commands.run_history(spark, path), print, preview=True)
        else:
            overview = commands.run_overview(spark, path)
            for row in overview.toLocalIterator():
                print(row.year_month, row.alert_count)
    except ValueError as err:
        print(err, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
