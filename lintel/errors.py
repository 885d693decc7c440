"""Exception types that callers can handle individually."""


class LintelError(Exception):
    """Base class for all errors raised explicitly by the library."""


class TableNotFoundError(LintelError):
    """No data has been written to the table's path yet."""


class TableExistsError(LintelError):
    """A table cannot be created because its path already contains data."""


class StaleVersionError(LintelError):
    """A stream is behind its output tables, for example after losing its checkpoint."""


class UnreachableFolderError(LintelError):
    """A storage folder is missing, is not a folder, or cannot be reached."""


class AmbiguousFolderError(LintelError):
    """A folder contains both current and superseded files, with no way to distinguish them."""


class ColumnMismatchError(LintelError):
    """Stored files do not have the expected columns or partition keys."""


class RejectedInputError(LintelError):
    """A job running in strict mode encountered invalid input."""


class NoSharedFolderError(LintelError):
    """The session runs on a cluster with no shared folder configured for intermediate tables."""
