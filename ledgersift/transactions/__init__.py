"""DataFrame transformations for cleaning, scoring and reporting on account transactions."""
