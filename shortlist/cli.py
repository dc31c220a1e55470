"""Command-line interface: `python -m shortlist import | run | job | list | score`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from shortlist.jobs import JOBS
from shortlist.models.boosting_params import BoostingParams
from shortlist.operators.blending import MODELS, BlendWeights
from shortlist.plans.full_run import STAGES, RecommendationRun
from shortlist.plans.results import score_result_file
from shortlist.plans.training import ModelSettings
from shortlist.session import build_session
from shortlist.sources.csv_import import SCANNERS, import_table
from shortlist.sources.outputs import ChangedInputError, Outputs
from shortlist.streaming.runner import StreamSettings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shortlist").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ChangedInputError) as error:
        raise SystemExit(f"shortlist: {error}") from error


def _import_table(options: argparse.Namespace) -> None:
    import_table(build_session(), options.table, options.csv, options.output)


def _run_stages(options: argparse.Namespace) -> None:
    dirs = (options.input, options.output)
    weights = BlendWeights(*options.weights)
    pipeline = RecommendationRun(
        build_session(), *dirs, _build_settings(options), weights=weights
    )
    if options.stage:
        pipeline.run_stage(options.stage)
    else:
        pipeline.run()
    if pipeline.is_finished("final"):
        pipeline.compare_stages().show()


def _run_job(options: argparse.Namespace) -> None:
    spark, job = build_session(), JOBS[options.name]
    stream_settings = StreamSettings(options.files_per_batch, options.every)
    all_kwargs = {
        "out_dir": options.output,
        "settings": _build_settings(options),
        "pace": stream_settings,
    }
    if options.weights:
        all_kwargs["weights"] = BlendWeights(*options.weights)
    job_kwargs = {
        name: all_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in all_kwargs
    }
    result_df = job(spark, options.input, **job_kwargs)
    Outputs(spark, options.output, options.name).table(
        f"{options.name}_result", result_df
    ).show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _score_file(options: argparse.Namespace) -> None:
    score_result_file(build_session(), options.lists, options.truth).show()


def _build_settings(options: argparse.Namespace) -> ModelSettings:
    boosting_params = BoostingParams(max_rounds=options.max_rounds)
    tree_params = {
        "max_depth": options.max_depth,
        "min_leaf_rows": options.min_leaf_rows,
    }
    return ModelSettings(
        options.batch_lines, options.max_batches, boosting_params, **tree_params
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shortlist", description="Recommend clusters from a log."
    )
    subparsers = parser.add_subparsers(required=True)

    import_parser = subparsers.add_parser(
        "import", help="make an input table from CSV files"
    )
    import_parser.add_argument("table", choices=SCANNERS)
    import_parser.add_argument("csv", help="a CSV file, or a folder of them")
    import_parser.add_argument(
        "--output", required=True, help="folder of the input tables"
    )
    import_parser.set_defaults(command=_import_table)

    run_parser = subparsers.add_parser("run", help="run or resume the seven stages")
    run_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    run_parser.set_defaults(command=_run_stages)
    _add_job_options(run_parser)

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="a job that `list` shows"
    )
    job_parser.set_defaults(command=_run_job)
    _add_job_options(job_parser)
    stream_group = job_parser.add_argument_group("streams")
    stream_group.add_argument(
        "--files-per-batch", type=int, help="the most files in a micro-batch"
    )
    stream_group.add_argument(
        "--every", help="keep running, with an interval such as '1 minute'"
    )

    subparsers.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_jobs
    )

    score_parser = subparsers.add_parser("score", help="give a result file's MAP@5")
    score_parser.add_argument("lists", help="CSV of id and space-separated clusters")
    score_parser.add_argument("truth", help="CSV of id and the true cluster")
    score_parser.set_defaults(command=_score_file)
    return parser


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for the results")
    weights_kwargs = {
        "type": float,
        "nargs": len(MODELS),
        "default": (),
        "metavar": MODELS,
    }
    parser.add_argument(
        "--weights", **weights_kwargs, help=f"of the blend {tuple(BlendWeights())}"
    )
    defaults = ModelSettings()
    training_group = parser.add_argument_group("training")
    for flag, default, help_text in (
        ("--batch-lines", defaults.batch_lines, "log lines per tree of the forest"),
        (
            "--max-batches",
            defaults.max_batches,
            "stop the forest after this many batches",
        ),
        (
            "--max-depth",
            defaults.max_depth,
            "the most splits above a forest's leaf; 0 for any",
        ),
        (
            "--min-leaf-rows",
            defaults.min_leaf_rows,
            "the fewest bookings in a forest's leaf",
        ),
        ("--max-rounds", defaults.boosting.max_rounds, "the most boosting rounds"),
    ):
        training_group.add_argument(
            flag, type=int, default=default, help=f"{help_text} ({default})"
        )
