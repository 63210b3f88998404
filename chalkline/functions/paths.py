"""Fields carried by landing paths such as
``landing/raw/tenant_code=<t>/api_year=<y>/<resource>/<yyyyMMddTHHmmss>-p00.jsonl``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def landing_path_fields(path: Column | str) -> dict[str, Column]:
    """Tenant, school year, resource folder and pull time read from a path."""
    p = F.col(path) if isinstance(path, str) else path
    tenant = F.regexp_extract(p, r"tenant_code=([^/]+)", 1)
    year = F.regexp_extract(p, r"api_year=([^/]+)", 1)
    stamp = F.regexp_extract(p, r"(\d{8}T\d{6})-p[^/]*$", 1)
    return {
        "path_tenant": F.when(tenant != "", tenant),
        "path_year": F.when(year != "", year).try_cast("int"),
        "path_pull": F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("yyyyMMdd'T'HHmmss")).cast("timestamp_ntz"),
    }
