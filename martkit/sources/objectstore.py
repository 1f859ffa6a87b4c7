"""Settings for S3-compatible object stores (custom endpoint, path-style access).

Pass the result to ``martkit.session.build_session(extra=...)`` or to ``spark-submit --conf``;
table roots may then be ``s3a://bucket/prefix`` URIs. Credentials always come from the caller or
from the cluster's credential provider, never from code.
"""

from __future__ import annotations


def object_store_conf(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    ssl: bool = True,
) -> dict[str, str]:
    """Hadoop S3A settings for a custom endpoint."""
    conf = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key is not None and secret_key is not None:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = (
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
        )
    return conf
