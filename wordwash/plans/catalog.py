"""Registry of built-in jobs by name, with their reference SQL queries where available."""

import inspect

from wordwash.plans import (
    authors,
    cleaning,
    delivery,
    estimates,
    learning,
    lexicon,
    networks,
    records,
    search,
    streams,
    text,
    vocabulary,
)

_MODULES = (
    text,
    cleaning,
    records,
    lexicon,
    vocabulary,
    estimates,
    authors,
    search,
    networks,
    learning,
    delivery,
    streams,
)

JOBS = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}
