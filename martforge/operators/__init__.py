"""DataFrame -> DataFrame operators of the warehouse: quarantine and cleaning,
slowly changing dimensions, fact joins, reconciliation and audit."""
