"""Command-line interface. See ``python -m calmroads --help``."""

import argparse
import logging
from collections.abc import Sequence

from calmroads.plans import refresh, updates
from calmroads.plans.workspace import Workspace
from calmroads.queries import get_queries_by_name
from calmroads.rules import DISTANCE_FIELDS, DEFAULT_RULES
from calmroads.runtime import build_session
from calmroads.sources.tables import read_with_schema, read_layers
from calmroads.streaming.extracts import catch_up


def _build_parser() -> argparse.ArgumentParser:
    stage_parser = argparse.ArgumentParser(add_help=False)
    stage_parser.add_argument("workspace", help="the output folder")
    for name in DISTANCE_FIELDS:
        option = f"--{name.replace('_', '-')}"
        stage_parser.add_argument(
            option,
            type=float,
            default=getattr(DEFAULT_RULES, name),
            help="default: %(default)s",
        )

    parser = argparse.ArgumentParser(
        prog="calmroads", description="Find road stretches for a 30 km/h limit."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, help_text in (
        ("refresh", "import, analyse, publish and export"),
        ("import", "replace the layers and eligible roads from a folder of extracts"),
        ("follow", "merge newly arrived extracts and redo what they affect"),
    ):
        subparser = subparsers.add_parser(name, parents=[stage_parser], help=help_text)
        subparser.add_argument(
            "--input", required=True, help="the folder of .osm.pbf files"
        )
    subparser = subparsers.add_parser(
        "analyse", parents=[stage_parser], help="replace the zones from stored layers"
    )
    subparser.add_argument(
        "--layers",
        help="a data folder whose layers to analyse instead of the workspace's",
    )
    subparser = subparsers.add_parser(
        "update",
        parents=[stage_parser],
        help="merge map diffs and redo what they affect",
    )
    subparser.add_argument(
        "--changes", required=True, help="Parquet files in the schema of osm_changes"
    )
    subparsers.add_parser(
        "publish",
        parents=[stage_parser],
        help="publish and export the stored roads and zones",
    )
    subparsers.add_parser(
        "shapefiles",
        parents=[stage_parser],
        help="export the stored zones as Shapefiles",
    )

    subparser = subparsers.add_parser(
        "query", help="run one of the ready-made jobs on a data folder"
    )
    subparser.add_argument(
        "name", choices=sorted(get_queries_by_name()), metavar="name"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    subparsers.add_parser("list", help="list the ready-made jobs")
    return parser


def _run_query(args: argparse.Namespace) -> None:
    result_df = get_queries_by_name()[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_stage(args: argparse.Namespace) -> None:
    rules = DEFAULT_RULES.with_distances(
        **{name: getattr(args, name) for name in DISTANCE_FIELDS}
    )
    spark = build_session()
    workspace = Workspace(spark, args.workspace)
    match args.command:
        case "refresh":
            refresh.run_full_refresh(workspace, args.input, rules)
        case "import":
            refresh.import_extracts(workspace, args.input, rules)
        case "follow":
            catch_up(workspace, args.input, rules)
        case "analyse":
            refresh.analyse(
                workspace,
                rules,
                read_layers(spark, args.layers) if args.layers else None,
            )
        case "update":
            updates.apply_changes(
                workspace, read_with_schema(spark, args.changes, "osm_changes"), rules
            )
        case "publish":
            workspace.publish()
            refresh.export(workspace)
        case "shapefiles":
            print(
                refresh.export_zone_shapefiles(
                    workspace.zones.read(), workspace.path("shapefiles")
                )
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Any failure exits the process with an error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("calmroads").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in sorted(get_queries_by_name().items()):
            print(f"{name}: {query.__doc__}")
    elif args.command == "query":
        _run_query(args)
    else:
        _run_stage(args)
