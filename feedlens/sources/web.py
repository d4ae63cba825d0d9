"""HTTP requests as a DataFrame operation. Each executor task fetches several URLs concurrently."""

import sys
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from feedlens import __version__
from feedlens.session import shuffle_partitions
from feedlens.sources.folders import reliable_checkpoint

# Pickle this module's helpers by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 10
_REQUESTS_PER_TASK = 16

# Status code and body; both are ``None`` if no response was received.
HttpResponse = tuple[int | None, str | None]
HttpGet = Callable[[str], HttpResponse]


def http_get(url: str) -> HttpResponse:
    """GET an HTTP or HTTPS URL without raising. Other schemes return ``(None, None)``."""
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        http_request = request.Request(
            url, headers={"User-Agent": f"feedlens/{__version__}"}
        )
        with request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status, response.read().decode(charset, "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, LookupError, ValueError):
        return None, None


def fetch(requests: DataFrame, get: HttpGet = http_get) -> DataFrame:
    """Eagerly fetch each row's ``url`` and add ``status``, ``body`` and ``fetch_time``.

    Responses are checkpointed to shared storage, so a later executor loss neither repeats
    a request nor changes a response.
    """

    @pandas_udf("status INT, body STRING, fetch_time DOUBLE")
    def fetch_urls(urls: pd.Series) -> pd.DataFrame:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            rows = list(pool.map(lambda url: (*get(url), time.time()), urls))
        return pd.DataFrame(
            rows, columns=["status", "body", "fetch_time"], dtype=object
        )

    partitioned = requests.repartition(
        shuffle_partitions(requests.sparkSession), *requests.columns
    )
    responses = partitioned.withColumn("reply", fetch_urls.asNondeterministic()("url"))
    return reliable_checkpoint(responses.select(*requests.columns, "reply.*"))
