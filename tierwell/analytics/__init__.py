"""Taxi trip reports, implemented as DataFrame transformations.

Unless stated otherwise, ``trips`` contains rows that pass the silver validation rules, with an
integer ``passenger_count`` and the numeric ``year`` and ``month`` of their source file. Reports
aggregate before ranking or sorting, and all trip-level joins use ``tierwell.operators.joins``.
"""
