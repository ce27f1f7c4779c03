"""Weekly customer-lifecycle analytics for ordering platforms, built on PySpark."""

from regulars.functions.weeks import Weeks
from regulars.settings import Rules, Scope

__all__ = ["Rules", "Scope", "Weeks"]
