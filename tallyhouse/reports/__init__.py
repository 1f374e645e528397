"""Reports, organised into one package per business area.

In each package, the topic modules define DataFrame transformations, ``queries`` runs them against a
data directory, and ``sql`` provides the equivalent queries in plain SQL.
"""
