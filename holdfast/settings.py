"""Deployment settings, read from environment variables to avoid hardcoding paths and secrets."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

DEFAULT_DATABASE = "churn_db"
DEFAULT_FACTOR = 100


@dataclass(frozen=True)
class Settings:
    """Data lake location and connection settings. Credentials are excluded from ``repr``."""

    root: str | None = None
    database: str = DEFAULT_DATABASE
    factor: int = DEFAULT_FACTOR
    s3_endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        """Load settings from the ``HOLDFAST_*`` and standard AWS environment variables."""
        return cls(
            root=environment.get("HOLDFAST_ROOT"),
            database=environment.get("HOLDFAST_DATABASE", DEFAULT_DATABASE),
            factor=int(environment.get("HOLDFAST_FACTOR", DEFAULT_FACTOR)),
            s3_endpoint=environment.get("AWS_ENDPOINT_URL"),
            access_key=environment.get("AWS_ACCESS_KEY_ID"),
            secret_key=environment.get("AWS_SECRET_ACCESS_KEY"),
            session_token=environment.get("AWS_SESSION_TOKEN"),
        )

    def s3_options(self) -> dict[str, str]:
        """Return Spark options for the S3A connector. Unset values fall back to the cluster configuration."""
        options = {
            "endpoint": self.s3_endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "session.token": self.session_token,
        }
        if self.s3_endpoint:
            options["path.style.access"] = "true"
        if self.session_token:
            options["aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
            )
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }
