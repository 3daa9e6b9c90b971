"""The queries stated a second time as plain DuckDB SQL, which the tests compare them with.

Each package keeps its statements in `sql/NAME.sql`. A statement reads the input tables, and any
other statement by its name as if that were a view.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def statements(*more_roots: Path) -> dict[str, str]:
    """Every statement by name, complete with those that it reads."""
    roots = (Path(__file__).parent, *more_roots)
    texts = {
        path.stem: path.read_text()
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }
    reads = {
        name: sorted(texts.keys() & _TABLE_REFERENCE_PATTERN.findall(text))
        for name, text in texts.items()
    }

    def complete(name: str) -> str:
        needed, pending = {}, [name]
        while pending:
            step = pending.pop()
            if step not in needed:
                needed[step] = reads[step]
                pending += reads[step]
        steps = TopologicalSorter(needed).static_order()
        clauses = ",\n".join(
            f"{step} AS MATERIALIZED (\n{texts[step]})" for step in steps
        )
        return f"WITH {clauses}\nSELECT * FROM {name}"

    return {name: complete(name) for name in texts}
