"""Column names, types and keys of the ledger and its staging table."""

MONEY = "decimal(13,2)"
MONEY_TOTAL = "decimal(23,2)"
CASH = "decimal(17,6)"
CASH_TOTAL = "decimal(27,6)"
RATE = "decimal(9,4)"
FINE_RATE = "decimal(13,8)"

FEEDS = ("installments", "payments", "statements")
RECORD_TYPES = ("BASE", "PAY", "EXT")

BILL_KEY = ("company_id", "bill_id")
INSTALLMENT_KEY = (*BILL_KEY, "installment_id")
CATEGORY_KEY = (*INSTALLMENT_KEY, "cost_center_id", "category_id")
RUN_KEY = ("run_no", *INSTALLMENT_KEY)
DELIVERY_KEY = ("run_no", "delivery_id")

# The ledger's business columns in table order. The content hash uses the same order.
BUSINESS_COLUMNS = {
    "company_id": "bigint",
    "company_name": "varchar(255)",
    "cost_center_id": "bigint",
    "cost_center_name": "varchar(255)",
    "category_id": "varchar(32)",
    "category_name": "varchar(255)",
    "customer_id": "bigint",
    "customer_name": "varchar(255)",
    "customer_tax_id": "varchar(32)",
    "document_number": "varchar(64)",
    "document_name": "varchar(255)",
    "bill_id": "bigint",
    "installment_id": "bigint",
    "condition_type": "varchar(255)",
    "issue_date": "date",
    "due_date": "date",
    "original_allocated": MONEY,
    "balance_allocated": MONEY,
    "settled_amount": MONEY,
    "settled_date": "date",
    "addition_amount": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
    "account_number": "varchar(64)",
}

LEDGER_COLUMNS = {
    "row_key": "varchar(64)",
    "row_hash": "varchar(64)",
    "ledger_id": "bigint",
    **BUSINESS_COLUMNS,
    "updated_at": "timestamp",
    "inserted_at": "timestamp",
}

# Staging schema. Each record type populates a subset of the columns and leaves the rest null.
STAGED_COLUMNS = {
    "company_id": "bigint",
    "bill_id": "bigint",
    "installment_id": "bigint",
    "company_name": "varchar(255)",
    "cost_center_id": "bigint",
    "cost_center_name": "varchar(255)",
    "category_id": "varchar(32)",
    "category_name": "varchar(255)",
    "rate": RATE,
    "customer_id": "bigint",
    "customer_name": "varchar(255)",
    "customer_tax_id": "varchar(32)",
    "document_number": "varchar(64)",
    "document_name": "varchar(255)",
    "condition_type": "varchar(255)",
    "issue_date": "date",
    "due_date": "date",
    "original_amount": MONEY,
    "balance_amount": MONEY,
    "settled_amount": MONEY,
    "settled_date": "date",
    "addition_amount": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
    "account_number": "varchar(64)",
    "statement_net": MONEY,
    "statement_date": "date",
}

# Maps ledger columns to the Portuguese names that existing spreadsheets and SQL depend on.
PORTUGUESE_NAMES = {
    "ledger_id": "id",
    "company_id": "Codigoempresa",
    "company_name": "NomeDaEmpresa",
    "cost_center_id": "CodigoDoCentroDeCusto",
    "cost_center_name": "NomeDoCentroDeCusto",
    "category_id": "numPlanoFinanceiro",
    "category_name": "PlanoFinanceiro",
    "customer_id": "CodigoDoCliente",
    "customer_name": "NomeDoCliente",
    "customer_tax_id": "NumeroCPFCNPJ",
    "document_number": "NumeroDoDocumento",
    "document_name": "NomeDoDocumento",
    "bill_id": "NumeroDoTitulo",
    "installment_id": "NumeroDaParcela",
    "condition_type": "NomeDoTipoDeCondicao",
    "issue_date": "DataDeEmissao",
    "due_date": "DataDeVencimento",
    "original_allocated": "ValorOriginalRateado",
    "balance_allocated": "SaldoAtual",
    "settled_amount": "ValorDaBaixaRateado",
    "settled_date": "Datadabaixa",
    "addition_amount": "AcrescimoRateado",
    "discount_amount": "DescontoRateado",
    "net_amount": "ValorLiquido",
    "account_number": "numConta",
}
