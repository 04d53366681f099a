"""DataFrame-to-DataFrame operators, grouped by subject.

Every operator is lazy: it only builds a plan.  Actions happen in the readers,
writers and the composite jobs in :mod:`lodgelens.plans`.
"""
