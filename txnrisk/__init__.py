"""Payment risk scoring, ingestion checks and fraud reporting on Apache Spark."""

from txnrisk.config import RiskConfig
from txnrisk.session import build_session
from txnrisk.sources.store import Store

__all__ = ["RiskConfig", "Store", "build_session"]
