"""Run one corpus query on the tables of a folder, and store its result as Parquet."""

import argparse
import inspect

from terranest.llm import queries
from terranest.runtime.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="terranest.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("corpus", help="the folder with the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    QUERIES[args.query](build_session(), args.corpus).write.parquet(args.output)
