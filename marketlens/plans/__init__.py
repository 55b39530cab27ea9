"""Business logic as DataFrame transformations, organized into one package per domain.

Each package's ``queries`` module applies the transformations to the source tables, and its ``sql``
directory holds the equivalent reference SQL used by the tests.
"""
