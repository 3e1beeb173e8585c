"""Column expressions shared by the operators: tokenizers, strict number
parsing, date parsing and exact decimal formatting.  All are Spark built-ins,
so they stay inside whole-stage code generation."""
