"""Parallel fetchers of the two paged JSON feeds, landing raw pages.

Requests are rows (see :mod:`coursefold.operators.requests`); Spark spreads
them over ``partitions`` tasks, which also caps the number of concurrent
calls to the service. Each task calls the service through a *transport*
``(url, params, timeout) -> (status, body, error)``; the default one uses
the standard library's HTTP client. Failed calls become rows with a null
status or a non-200 status and the error text, never a failed job; the
parse step later decides which pages are usable. Pages are landed raw so
that every later step can be replayed without calling the service again.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from coursefold.session import ship_package

COURSE_URL = "https://api.coursera.org/api/courses.v1"
COURSE_FIELDS = "name,slug,description,primaryLanguages,domainTypes"
SUBJECT_URL = "https://openlibrary.org/subjects/{slug}.json"
#: What the public pages of courses and works start with; a slug or key follows.
COURSE_LINKS = "https://www.coursera.org/learn/"
WORK_LINKS = "https://openlibrary.org"
DEFAULT_TIMEOUT = 30.0

PAGE_SCHEMA = ("run_id long, feed string, category_slug string, request_offset long, "
               "status int, body string, error string, fetched_at timestamp")


def http_transport(url: str, params: dict, timeout: float):
    """GET ``url`` with query ``params``; returns (status, body, error)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace"), str(e)
    except Exception as e:  # timeouts, resets, DNS: no answer
        return None, None, f"{type(e).__name__}: {e}"


def _fetcher(feed: str, page_size: int, timeout: float, transport, course_url: str,
             subject_url: str):
    def fetch(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if feed == "course":
                    url = course_url
                    params = {"fields": COURSE_FIELDS, "limit": page_size,
                              "start": int(row.request_offset)}
                else:
                    url = subject_url.format(slug=urllib.parse.quote(row.category_slug))
                    params = {"limit": page_size, "offset": int(row.request_offset),
                              "details": "true"}
                status, body, error = transport(url, params, timeout)
                out.append((row.run_id, feed, getattr(row, "category_slug", None),
                            int(row.request_offset), status, body, error,
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["run_id", "feed", "category_slug", "request_offset",
                                             "status", "body", "error", "fetched_at"])
    return fetch


def fetch_pages(requests: DataFrame, feed: str, partitions: int, page_size: int = 100,
                timeout: float = DEFAULT_TIMEOUT, transport=http_transport,
                course_url: str = COURSE_URL, subject_url: str = SUBJECT_URL) -> DataFrame:
    """Fetch one page per request row in ``partitions`` parallel tasks.

    ``requests`` has run_id, request_offset and, for the subject feed,
    category_slug. The result is the raw page table of the feed; write it
    before parsing, since every action on it would call the service again.
    """
    ship_package(requests.sparkSession, sys.modules[__name__])
    if "category_slug" not in requests.columns:
        requests = requests.withColumn("category_slug", F.lit(None).cast("string"))
    spread = requests.select("run_id", "category_slug", "request_offset").repartition(partitions)
    return spread.mapInPandas(_fetcher(feed, page_size, timeout, transport, course_url,
                                       subject_url), PAGE_SCHEMA)


def probe_total_body(transport=http_transport, course_url: str = COURSE_URL,
                     timeout: float = DEFAULT_TIMEOUT):
    """One-record probe of the course feed: (status, body) whose paging.total sizes the run."""
    status, body, _ = transport(course_url, {"limit": 1}, timeout)
    return status, body


def json_body(obj) -> str:
    return json.dumps(obj, separators=(",", ":"))
