"""Small hand-made inputs. All rows are invented for the tests."""

import os

EDGE_CSV = """img,title,console,genre,publisher,developer,critic_score,total_sales,na_sales,jp_sales,pal_sales,other_sales,release_date,last_update
/b/1.jpg,Amber Road,PS4,Action,Pub A,Dev A,9.5,10.0,5.0,0.5,3.5,1.0,2014-11-18,2018-01-03
/b/2.jpg,Amber Road,X360,Action,Pub A,Dev A,,10.0,6.0,,3.0,1.0,2013-09-17,
/b/3.jpg,Blue Lantern, DS ,Role-Playing ,Pub B,Dev B,8.0,4.0,0.25,3.5,0.25,,2013-01-01,
/b/4.jpg,Corner Kick,ps4,ACTION,Pub C,Dev C,7.0,3.0,0.5,0.25,2.0,0.25,2014-12-31,
/b/5.jpg,Dead Heat,PC,Racing,Pub C,,,2.0,0.5,0.5,0.5,0.5,2015-06-01,
/b/6.jpg,Empty Shelf,PC,Racing,Pub D,Dev D,,,,,,,2015-06-02,
/b/7.jpg,Far Shore,Wii,Sports,Pub D,Dev D,,1.5,,0.25,0.25,1.0,,
/b/8.jpg,,Wii,Sports,Pub D,Dev D,,0.5,0.5,,,,2016-02-29,
/b/9.jpg,"Go, Go, Golf",PS4,Action,Pub E,Dev E,,2.25,1.0,1.0,,0.25,2016-03-01,
/b/10.jpg,Hollow,,Puzzle,Pub E,Dev E,,0.25,,0.25,,,2016-04-01,
/b/11.jpg,Inkwell,PC,,Pub E,Dev E,,0.25,,,0.25,,2016-05-01,
/b/12.jpg,Just Zero,PC,Puzzle,Pub E,Dev E,,0.0,,,,,2016-06-01,
"""

DIALECT_CSV = 'id,title,total_sales\n1,"Plain, with comma",1.0\n2,"The ""Big"", Bad One",2.0\n3,"Two\nLines",3.0\n'

DIRTY_CSV = """id,total_sales,jp_sales,na_sales,release_date
1,1.5,,1,2020-01-05
2,N/A,,2,2020
3,,,,2020-1-5
4,2.0,,3,05/01/2020
5,2.5,,4,2020-02-30
"""


def write(folder: str, name: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path
