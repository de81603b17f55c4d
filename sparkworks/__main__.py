"""Run one named job and write its result: ``python -m sparkworks JOB BASE_DIR OUT``.

Parameters pass as ``--param name=value`` (values parsed as Python literals
when they can be, e.g. ``--param k=20`` or ``--param users=[1,2]``). The result
is written as Parquet to OUT, replacing what is there. Submit it with
``spark-submit -m``-style launchers or run it locally; the session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings apply.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession

from sparkworks.plans import (
    calls, changes, estates, graph, logs, orders, people, posts, ratings, readings, streams, users,
)

MODULES = [calls, changes, estates, graph, logs, orders, people, posts, ratings, readings, streams, users]


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m sparkworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base_dir")
    parser.add_argument("out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"sparkworks-{args.job}").getOrCreate()
    result = known[args.job](spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
