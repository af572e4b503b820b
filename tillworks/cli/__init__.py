"""The command line.

A command is a function of the session and its options, which may return an exit status. Its name,
parameters and docstring make its help; ``options`` says what each parameter means.
"""
