"""Reusable column expressions (all JVM-side built-ins, no Python UDFs)."""

from riskwise.functions.columns import *
