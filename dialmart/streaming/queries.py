"""Queries that run each streaming job until all available files in a data directory are processed.

Given the `warehouse` of a previous run, a job resumes and reads only files added since that run.
"""

from pyspark.sql import DataFrame, SparkSession

from dialmart.academy.tables import EMPLOYEES, PAYMENTS, STUDENTS, read_academy
from dialmart.sources.datasets import read_calls
from dialmart.sources.schemas import SOURCE_SCHEMAS
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming.calls import CallIndicators, CallIngest, RepeatFlags
from dialmart.streaming.payments import PaymentValidation
from dialmart.streaming.sessions import CallerSessions
from dialmart.streaming.volumes import CorrectedCounts, HourlyVolume, OutageAlerts
