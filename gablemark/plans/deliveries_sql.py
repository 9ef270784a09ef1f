"""DuckDB SQL equivalents of the queries in ``deliveries``."""

from gablemark.plans.shared_sql import FILE_CELLS_CTES, LIMITS, expand_template

_LIMIT_ROWS = ", ".join(
    f"('{name}', {low}, {high})" for name, (low, high) in LIMITS.items()
)

_VALIDATION_CTES = f"""
    judged_cells as (
        select * from file_cells
        left join expected using (file_id, column_name)
        left join (values {_LIMIT_ROWS}) limits(column_name, low, high) using (column_name)),
    broken as (
        select file_id, 'missing:' || column_name as error
        from expected anti join header_columns using (file_id, column_name)
        union select file_id, 'nulls:' || column_name from file_cells
            group by file_id, column_name having 20 * (count(*) - count(text)) > count(*)
        union select file_id, 'type:' || column_name from judged_cells
            where (declared_type = 'int' and not is_integer)
                or (declared_type = 'float' and not is_decimal)
        union select file_id, 'below:' || column_name from judged_cells where as_float < low
        union select file_id, 'above:' || column_name from judged_cells where as_float > high
        union select file_id, 'domain:location' from file_cells
            where column_name = 'location' and text not in ('Downtown', 'Suburbs', 'Rural')),
    verdicts as (
        select file_id, coalesce(n, 0) as n_rows, coalesce(found, []) as errors,
            found is null as is_valid
        from (select distinct file_id from home_file_lines)
        left join (select file_id, count(*) as n from data_lines group by all) using (file_id)
        left join (select file_id, list(error order by error) as found from broken group by all)
            using (file_id))"""

_TYPED_ROWS = f"""(
    select file_id, line_no,
        {expand_template("max(as_int) filter (column_name = '@') as @", ("square_feet", "bedrooms"))},
        {expand_template("max(as_float) filter (column_name = '@') as @", ("bathrooms", "age"))},
        max(text) filter (column_name = 'location') as location,
        max(as_float) filter (column_name = 'price') as price,
        coalesce(list(column_name order by column_name) filter (text is not null and (
            (column_name in ('square_feet', 'bedrooms') and as_int is null)
            or (column_name in ('bathrooms', 'age', 'price') and as_float is null))), [])
            as bad_columns
    from file_cells group by file_id, line_no)"""

VALIDATE_HOME_FILES = (
    f"with {FILE_CELLS_CTES}, {_VALIDATION_CTES} select * from verdicts"
)

INGEST_HOME_FILES = f"""
    with {FILE_CELLS_CTES}, {_VALIDATION_CTES}
    select * exclude (bad_columns) from {_TYPED_ROWS}
    where file_id in (select file_id from verdicts where is_valid)"""

LOAD_HOME_ROWS = f"with {FILE_CELLS_CTES} select * from {_TYPED_ROWS}"

FILE_HEADER_CHECK = f"""
    with {FILE_CELLS_CTES}
    select file_id, column_name,
        case when column_no is null then 'missing' when declared_type is null then 'extra'
            else 'present' end as status,
        column_no, column_no is not null as passed
    from expected full join header_columns using (file_id, column_name)"""

FILE_COLUMN_TYPES = f"""
    with {FILE_CELLS_CTES}
    select *, found_type in (declared_type, 'empty')
        or (found_type = 'int' and declared_type = 'float') as passed
    from (
        select file_id, column_name, declared_type,
            case when count(text) = 0 then 'empty' when bool_and(is_integer) then 'int'
                when bool_and(is_decimal) then 'float' else 'str' end as found_type
        from expected join header_columns using (file_id, column_name)
        left join file_cells using (file_id, column_name)
        group by all)"""

EXPORT_LISTINGS_CSV = """
    select revision_id, listing_id, nullif(feed, 'NA') as feed, square_feet, bedrooms, bathrooms,
        age, nullif(location, 'NA') as location, price, nullif(remarks, 'NA') as remarks, withdrawn
    from listings"""
