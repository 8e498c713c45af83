"""Independent DuckDB statements of what the jobs return.

Each ``<name>.sql`` beside this module states one job's result over the
input tables registered as views under their own names, with the run day
2026-07-01 written in.  ``{name}`` in a statement stands for the statement of
that name.  The tests compare each job with its statement.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    texts = {f.name[:-4]: f.read_text() for f in resources.files(__package__).iterdir() if f.name.endswith(".sql")}

    def whole(text: str) -> str:
        return re.sub(r"\{([a-z]\w*)\}", lambda name: whole(texts[name[1]]), text)

    return {name: whole(texts[name]) for name in sorted(texts)}
