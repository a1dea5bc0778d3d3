"""Job parameters, with defaults that session settings can override.

=============================  ==================================  ==========
Spark setting                  Meaning                             Default
=============================  ==================================  ==========
spark.webdelta.baseline        baseline version label              v1
spark.webdelta.candidate       candidate version label             v2
spark.webdelta.threshold       significance threshold, percent     20
spark.webdelta.topN            URLs kept per version               200
spark.webdelta.topPages        pages listed per version            10
spark.webdelta.sitePattern     regex matching site URLs at start   the shop's own host
spark.webdelta.importVersions  versions with exports of their own  v3,v4
spark.webdelta.historyVersions versions of trend lines, in order   v1,v2,v3,v4
spark.webdelta.streamMax...    files per streaming micro-batch     1000
                               (``streamMaxFilesPerTrigger``)
=============================  ==================================  ==========
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

# The shop whose counter exports this project analyses: its own host, with or
# without "www.", over http or https.  Look-alike hosts that begin with it pass.
SHOP_SITE_PATTERN = r"^https?://(www[.])?fernbrook[.]example"


@dataclass(frozen=True)
class JobSettings:
    base: str = "v1"
    cand: str = "v2"
    threshold: float = 20.0
    top_n: int = 200
    top_pages: int = 10
    top_pages_count_k: int = 3
    site_pattern: str = SHOP_SITE_PATTERN
    import_versions: tuple[str, ...] = ("v3", "v4")
    history_versions: tuple[str, ...] = ("v1", "v2", "v3", "v4")


def settings_for(spark: SparkSession) -> JobSettings:
    """Defaults overridden by any ``spark.webdelta.*`` session settings."""
    get = spark.conf.get
    return JobSettings(
        base=get("spark.webdelta.baseline", "v1"),
        cand=get("spark.webdelta.candidate", "v2"),
        threshold=float(get("spark.webdelta.threshold", "20")),
        top_n=int(get("spark.webdelta.topN", "200")),
        top_pages=int(get("spark.webdelta.topPages", "10")),
        site_pattern=get("spark.webdelta.sitePattern", SHOP_SITE_PATTERN),
        import_versions=tuple(get("spark.webdelta.importVersions", "v3,v4").split(",")),
        history_versions=tuple(get("spark.webdelta.historyVersions", "v1,v2,v3,v4").split(",")),
    )
