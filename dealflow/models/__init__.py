"""Statistical models of leads and deals."""


class ConvergenceError(RuntimeError):
    """Raised when a fit hits its iteration limit, since unconverged results could be mistaken for valid ones."""
