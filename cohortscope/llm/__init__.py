"""Operations for preparing language-model training data at corpus scale.

Every module holds one operation as a function of DataFrames and a
``*_from_tables(spark, base_dir)`` form that applies it to a whole table.
Nothing else in the library imports this package.
"""
