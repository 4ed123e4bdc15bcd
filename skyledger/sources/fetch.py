"""Fetching remote JSON as a distributed job.

A transport turns a DataFrame of requests into the same rows with ``status``
and ``body`` added; ``status`` is NULL when no response arrived (a timeout).
Results are written once to a staging folder before anything reads them, so
checks, writes and task retries downstream never repeat a request.

* :class:`ResponseTableTransport` answers from a stored table of responses
  keyed like the requests (used for replays, backfills and tests).
* :class:`HttpTransport` issues GET requests from the executors, a bounded
  number of partitions at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FetchError(RuntimeError):
    """A fetch that must stop the whole run."""


class ResponseTableTransport:
    """Answers each request with the stored response of the same key, if any."""

    def __init__(self, responses: DataFrame, keys: dict[str, str]):
        # keys: request column -> response column
        self.responses = responses
        self.keys = keys

    def fetch(self, requests: DataFrame) -> DataFrame:
        renamed = self.responses.select(
            *[F.col(resp).alias(req) for req, resp in self.keys.items()],
            F.col("status").alias("status"), F.col("body").alias("body"))
        return requests.join(renamed, list(self.keys), "left")


class HttpTransport:
    """GET each request's ``url`` from the executors with a timeout.

    ``partitions`` caps concurrency: each partition fetches its rows in turn.
    Rows whose request times out (or cannot be reached) get a NULL status.
    ``url_of`` turns the request rows into the URLs to fetch (default: the
    ``url`` column), so requests can be pointed at a mirror or a replay.
    """

    def __init__(self, partitions: int = 8, timeout_s: float = 30.0, url_of=None):
        self.partitions = partitions
        self.timeout_s = timeout_s
        self.url_of = url_of

    def fetch(self, requests: DataFrame) -> DataFrame:
        timeout_s = self.timeout_s
        if self.url_of is not None:
            requests = requests.withColumn("url", self.url_of(requests))
        out_schema = T.StructType(requests.schema.fields + [
            T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])

        def fetch_batches(batches):
            import urllib.error
            import urllib.request

            for pdf in batches:
                statuses, bodies = [], []
                for url in pdf["url"]:
                    try:
                        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                            # Non-HTTP schemes (file://, used for replays) carry no status.
                            statuses.append(resp.status if resp.status is not None else 200)
                            bodies.append(resp.read().decode("utf-8"))
                    except urllib.error.HTTPError as err:
                        statuses.append(err.code)
                        bodies.append(err.read().decode("utf-8", "replace"))
                    except OSError:
                        statuses.append(None)
                        bodies.append(None)
                pdf = pdf.assign(status=statuses, body=bodies)
                pdf["status"] = pdf["status"].astype("Int32")
                yield pdf

        return requests.repartition(self.partitions).mapInPandas(fetch_batches, out_schema)
