"""DataFrame transformations.

Operators share three schemas. *Points* have ``pk_col``, ``x_val`` and ``y_val``. *Labelled* points add
``clust_id``. *Centres* have ``clust_id``, ``clust_x_val`` and ``clust_y_val``. Unless documented otherwise,
operators expect finite coordinates, as returned by :func:`flockwise.prepare_points`. Arguments that
name additional columns, such as ``group`` or ``features``, must be plain identifiers.
"""
