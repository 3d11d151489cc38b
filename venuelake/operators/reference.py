"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes one job's result over the raw tables,
registered as views under their table names.  ``__PAGE_VIEWS__`` stands for
the ``page_views`` derivation of ``sql/page_views.sql`` and ``__API_LABELS__``
for the labelled request log of ``sql/api_labels.sql``.  The test suite runs
these statements and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
# Placeholders for derivations several statements share, and their files.
_SHARED = {"__PAGE_VIEWS__": "page_views", "__API_LABELS__": "api_labels",
           "__PAGE_VIEW_POSTS__": "page_view_posts", "__CITY_KEYS__": "city_keys",
           "__SEARCHES__": "searches", "__PLATFORM_STATS__": "platform_stats",
           "__POPULAR_VENUES__": "popular_venues", "__REGISTER_USERS__": "register_users",
           "__STANDARDIZE_VENUE_CITIES__": "standardize_venue_cities",
           "__VENUE_HISTORY__": "venue_history",
           "__CREATE_OUTCOMES__": "create_outcomes", "__UPDATE_OUTCOMES__": "update_outcomes",
           "__CREATE_VENUES__": "create_venues",
           "__VENUE_CHANGE_OUTCOMES__": "venue_change_outcomes",
           "__REGISTRATION_OUTCOMES__": "registration_outcomes",
           "__VENUE_SEARCH_INDEX__": "venue_search_index",
           "__CREDITED_VIEWS__": "credited_views", "__SESSIONIZED__": "sessionized"}
# Statements that are both jobs and building blocks of other statements.
_JOBS_TOO = {"create_venues", "venue_change_outcomes", "registration_outcomes",
             "platform_stats", "popular_venues", "register_users", "standardize_venue_cities",
             "venue_history", "venue_search_index"}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql")
                  if p.stem not in _SHARED.values() or p.stem in _JOBS_TOO)


def _shared(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The complete reference statement of job ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    # Building blocks may use one another, so expand until no placeholder is left.
    while any(token in text for token in _SHARED):
        for token, shared in _SHARED.items():
            text = text.replace(token, _shared(shared))
    return text
