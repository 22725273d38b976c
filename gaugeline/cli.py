"""The command line: run the report, the forecast or any ready-made analysis."""

import argparse
import datetime
import inspect
from collections.abc import Sequence
from dataclasses import fields, replace

from gaugeline import defaults
from gaugeline.forecasting.config import CORRECTED_CONFIG, KernelConfig
from gaugeline.jobs.climate_report import (
    ReportSettings,
    climate_report_top_rows,
    run_climate_report,
)
from gaugeline.jobs.kernel_forecast import run_kernel_forecast
from gaugeline.queries.catalog import all_queries
from gaugeline.session import get_session
from gaugeline.sources.delivery import DeliveryLayout
from gaugeline.sources.results import write_result


def _layout_from_args(options: argparse.Namespace) -> DeliveryLayout:
    return DeliveryLayout(
        *(getattr(options, field.name) for field in fields(DeliveryLayout))
    )


def _report_settings_from_args(options: argparse.Namespace) -> ReportSettings:
    divisor = "observed" if options.observed_days else defaults.MONTHLY_MEAN_DIVISOR
    return ReportSettings(options.region, divisor=divisor)


def _run_report(options: argparse.Namespace) -> None:
    settings = _report_settings_from_args(options)
    layout = _layout_from_args(options)
    run_climate_report(
        get_session(), options.input, options.output, settings, options.on_bad, layout
    )


def _show_top_rows(options: argparse.Namespace) -> None:
    settings = _report_settings_from_args(options)
    layout = _layout_from_args(options)
    results = climate_report_top_rows(
        get_session(), options.input, settings, options.on_bad, layout, options.rows
    )
    for name, df in results.items():
        print(name)
        df.orderBy("sort_pos").drop("sort_pos").show(options.rows, truncate=False)


def _run_forecast(options: argparse.Namespace) -> None:
    bandwidths = {
        name: getattr(options, name) for name in ("h_distance_km", "h_date", "h_time")
    }
    preset = replace(
        CORRECTED_CONFIG if options.corrected else KernelConfig(),
        swap_axes=options.swap_axes,
    )
    config = replace(
        preset,
        **{name: value for name, value in bandwidths.items() if value is not None},
    )
    target = options.latitude, options.longitude, options.date, options.hours
    predictions = run_kernel_forecast(
        get_session(),
        options.input,
        options.output,
        *target,
        config,
        options.on_bad,
        _layout_from_args(options),
    )
    predictions.orderBy("kernel", "target_hour").show(2 * len(options.hours))


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"there is no analysis {options.name!r}; the list command names them all"
        )
    result = query(get_session(), options.archive)
    if options.output is None:
        result.show(truncate=False)
    elif options.format == "text":
        write_result(result, options.output)
    else:
        result.write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument("input", help="folder of delivered text files")
    delivery.add_argument(
        "--on-bad",
        choices=("fail", "drop"),
        default="fail",
        help="what a bad line does",
    )
    for field in fields(DeliveryLayout):
        delivery.add_argument(
            f"--{field.name}",
            default=field.default,
            metavar="NAME",
            help="file or folder in input",
        )
    reporting = argparse.ArgumentParser(add_help=False, parents=[delivery])
    reporting.add_argument(
        "--region", required=True, help="the region whose precipitation is averaged"
    )
    reporting.add_argument(
        "--observed-days",
        action="store_true",
        help="average over observed days, not over 31",
    )

    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    report = subparsers.add_parser(
        "report", parents=[reporting], help="write the climate report's seven results"
    )
    report.add_argument("output", help="folder for the results")
    report.set_defaults(run=_run_report)

    top_rows = subparsers.add_parser(
        "top-rows", parents=[reporting], help="print the first rows of each result"
    )
    top_rows.add_argument("--rows", type=int, default=defaults.TOP_ROWS)
    top_rows.set_defaults(run=_show_top_rows)

    forecast = subparsers.add_parser(
        "forecast", parents=[delivery], help="forecast one place and day"
    )
    forecast.add_argument("output", help="new folder for the predictions")
    forecast.add_argument("--latitude", type=float, default=defaults.TARGET_LATITUDE)
    forecast.add_argument("--longitude", type=float, default=defaults.TARGET_LONGITUDE)
    forecast.add_argument(
        "--date", type=datetime.date.fromisoformat, default=defaults.TARGET_DATE
    )
    forecast.add_argument("--hours", type=int, nargs="+", default=defaults.TARGET_HOURS)
    forecast.add_argument(
        "--corrected",
        action="store_true",
        help="use the corrected settings, not the standard ones",
    )
    forecast.add_argument(
        "--swap-axes",
        action="store_true",
        help="exchange latitude and longitude in distances",
    )
    forecast.add_argument(
        "--h-distance-km", type=float, help="width of the place kernel"
    )
    forecast.add_argument(
        "--h-date", type=float, help="width of the day kernel, in days"
    )
    forecast.add_argument(
        "--h-time", type=float, help="width of the hour kernel, in hours"
    )
    forecast.set_defaults(run=_run_forecast)

    subparsers.add_parser("list", help="name the ready-made analyses").set_defaults(
        run=_list_queries
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made analysis on an archive"
    )
    query.add_argument("name")
    query.add_argument("archive", help="folder of Parquet tables")
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are printed",
    )
    query.add_argument("--format", choices=("parquet", "text"), default="parquet")
    query.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (ValueError, FileExistsError) as error:
        parser.error(str(error))
