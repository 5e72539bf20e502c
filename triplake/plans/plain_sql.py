"""Plain SQL stating what each named job returns, run by DuckDB over the source tables as views.

Each ``sql/<name>.sql`` file states in plain SQL what the job of that name returns; tests compare
the Spark job with it. A file may include a shared list of CTEs by a line ``-- include: trip_star`` (refine,
repair and star) or ``-- include: street`` (all street-hail rows), which is replaced by that file.
"""

from __future__ import annotations

from importlib import resources

_DIR = resources.files(__package__) / "sql"
_SHARED = {"trip_star", "street"}


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def render(name: str) -> str:
    out = []
    for line in _text(name).splitlines():
        if line.startswith("-- include: "):
            out.append(_text(line.split(":", 1)[1].strip()).rstrip())
        else:
            out.append(line)
    return "\n".join(out) + "\n"


def plain_sql() -> dict[str, str]:
    """SQL of every job that has one, by job name."""
    names = sorted(p.name[:-4] for p in _DIR.iterdir() if p.name.endswith(".sql"))
    return {n: render(n) for n in names if n not in _SHARED}
